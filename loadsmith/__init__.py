"""loadsmith: Spark jobs for a staged employee feed and the warehouse tables it lands in."""
