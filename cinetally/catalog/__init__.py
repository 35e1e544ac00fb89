"""Build the clean catalog from raw fetched records: cleaning, audits, history and incremental merges."""
