"""Request sources: tables, JSON log folders, Kafka topics and replayed archives."""
