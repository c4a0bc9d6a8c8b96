"""DataFrame operators: capture, queue, directory mapping, state, reports and landed-feed tables."""
