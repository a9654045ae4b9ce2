"""Native column expressions (no UDFs) for names, types, values, payloads, filters and digests."""
