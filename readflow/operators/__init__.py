"""DataFrame transformations that write only scratch tables. ``plans`` composes them into jobs."""
