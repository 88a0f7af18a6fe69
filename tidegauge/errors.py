"""Exception types that callers can handle separately."""


class SchemaError(ValueError):
    """A table is missing required columns."""


class EmptyInputError(ValueError):
    """A table has no usable rows."""


class LabelError(ValueError):
    """A target column contains values that are neither the positive nor the negative class."""


class UnsupportedFormatError(ValueError):
    """A file's extension does not match a supported format."""


class CorruptSourceError(ValueError):
    """A file or saved artifact exists but cannot be parsed."""
