"""Reports on attribution, match quality, source quality and the stored history."""
