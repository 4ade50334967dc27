"""DataFrame -> DataFrame operators over the Bronze, Silver, Gold and Serving layers."""
