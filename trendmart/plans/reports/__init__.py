"""Reports on trend searches by audience, region and time."""
