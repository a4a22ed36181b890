"""Social posts: redaction, scoring, buzz and embeddings."""
