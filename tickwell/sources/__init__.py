"""Reading raw tables and landed feeds, parsing them, keyed upserts, generated series and sinks."""
