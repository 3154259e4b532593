"""Reports on the programme's audience and geographic coverage."""
