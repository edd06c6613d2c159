"""tunelake: a PySpark star-schema lake for music-listening data (catalog + event log)."""
