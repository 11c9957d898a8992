"""Profile, clean and classify shape measures of crop specimens on Apache Spark."""

__version__ = "0.1.0"
