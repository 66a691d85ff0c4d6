"""DataFrame operators: windows, sessions, ordered sums, rankings, facets, joins and mutations."""
