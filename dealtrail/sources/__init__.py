"""I/O for topics, warehouse tables, scratch space and run leases."""
