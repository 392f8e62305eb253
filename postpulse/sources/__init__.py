"""Reading and writing the stored layers: catalog, archive, raw, master, sentiment."""
