"""Sources that read collections in slices from files, databases, raw dumps and live data stores."""
