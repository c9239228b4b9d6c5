"""MLlib models that help to tune the screens and the page lookup."""
