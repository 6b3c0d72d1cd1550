"""Publishing: CSV handoffs, the append-only run log, audit copies and outboxes."""
