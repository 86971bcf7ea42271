"""The warehouse tables, views, checks and model jobs, as DataFrame plans."""
