"""Discovery, validation and ingestion of suppliers' master and quote files."""
