"""Custom exceptions raised by the library."""


class SchemaError(ValueError):
    """Input column names or order do not match the expected schema."""


class DataError(ValueError):
    """Input data failed validation."""


class NotFittedError(RuntimeError):
    """Preprocessing state or a model was used before it was fitted or completely saved."""


class StageError(RuntimeError):
    """A stage of the experiment suite failed or left incomplete results."""
