"""feedwright: Spark jobs for supplier-feed reconciliation and survey feedback."""
