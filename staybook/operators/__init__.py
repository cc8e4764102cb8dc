"""DataFrame -> DataFrame operators for arrival/departure event logs."""
