"""Incremental and streaming loaders that keep loaded tables current as extract files arrive."""
