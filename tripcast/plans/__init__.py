"""Jobs: each reads the raw tables under a root, runs operators and returns
a DataFrame; loads also write the fact table, dimension or marts."""
