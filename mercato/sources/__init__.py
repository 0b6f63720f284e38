"""Raw source tables: declared schemas, readers and landing-file loaders."""
