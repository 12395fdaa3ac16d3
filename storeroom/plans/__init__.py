"""The business jobs, composed from ``operators`` and ``functions``."""
