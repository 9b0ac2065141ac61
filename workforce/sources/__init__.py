"""Reading and writing staging, feed and warehouse tables."""
