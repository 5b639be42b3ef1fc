"""DataFrame operators: each takes its entity keys and time column explicitly."""
