"""Data quality: pre-load checks on deliveries and post-load audits of the stored tables."""
