"""DataFrame operators: messages, routing, documents, postings, search, monitoring."""
