"""Exceptions raised by the library."""


class SettingError(ValueError):
    """A setting is missing or invalid. Raised before any data is read."""
