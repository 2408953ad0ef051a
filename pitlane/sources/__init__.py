"""Sources and sinks: table readers, CSV feed scans and the model bundle store."""
