"""DataFrame operators: totals, nearest-neighbour joins, ranks, roll-ups, statistics."""
