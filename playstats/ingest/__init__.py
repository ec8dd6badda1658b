"""Raw event ingestion: parsing, cleaning, staging and idempotent loading."""
