"""Models trained on the warehouse tables."""
