"""Tables backing the technical and news dashboards."""
