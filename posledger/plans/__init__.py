"""Jobs composed from the operators: the import, the reconciliation and the export."""
