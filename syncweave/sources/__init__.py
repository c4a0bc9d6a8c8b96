"""Typed readers for the contact store and for landed feed pages."""
