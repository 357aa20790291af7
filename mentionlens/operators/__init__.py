"""DataFrame-to-DataFrame jobs: selection, measures, networks, monthly lists, timelines,
statistics, corpus cleaning and spam filtering."""
