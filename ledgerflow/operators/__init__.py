"""Table-to-table building blocks: cleaning, grouping, joining, ranking, layout."""
