"""DataFrame operators: validation, quality reports and gates, flattening,
batch summaries, lake maintenance and the current-post merge."""
