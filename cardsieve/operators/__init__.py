"""DataFrame operators. None depends on storage paths or requires a group to fit in one task."""
