"""Link patient health records to state death records without a reliable join key."""

__version__ = "0.1.0"
