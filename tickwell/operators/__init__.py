"""DataFrame operators: staging, marts, indicators, features, retrieval, reshaping, checks and reports."""
