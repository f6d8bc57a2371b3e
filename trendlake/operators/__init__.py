"""DataFrame transforms of the lake: refine, trends, reports, gold upkeep and audits."""
