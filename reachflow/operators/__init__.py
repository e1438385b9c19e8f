"""DataFrame -> DataFrame operators: extraction, graph, reach, trends, timelines,
reports and keyed-state merges."""
