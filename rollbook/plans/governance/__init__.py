"""Reports on the catalog, permissions and security log. These jobs do not enforce any policy."""
