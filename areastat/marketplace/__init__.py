"""The care marketplace: matching requests with services and tracking the resulting links."""
