"""Reading and writing catalog data: stored tables, crawled pages, databases."""
