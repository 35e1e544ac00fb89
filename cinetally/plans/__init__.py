"""End-to-end pipelines, such as batch, report and audit, that each write tables to an output directory."""
