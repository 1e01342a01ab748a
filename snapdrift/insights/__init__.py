"""Analytics on the exports: dependencies, database copies, sensitive columns and run failures."""
