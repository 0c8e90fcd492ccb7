"""DataFrame-to-DataFrame operators: validation, crawl merges, linking and rescaling."""
