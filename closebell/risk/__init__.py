"""Growth and risk metrics, all computed from one cleaned return per listing and day."""
