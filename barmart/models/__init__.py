"""Statistical models fitted to price bars."""
