"""Jobs that write data: preparation, the medallion layers, the loads and the dashboard refresh."""
