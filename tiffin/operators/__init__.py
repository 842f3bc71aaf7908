"""DataFrame-to-DataFrame transforms. They do no I/O, so batch jobs and
Structured Streaming queries share them unchanged."""
