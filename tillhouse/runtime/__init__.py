"""What all other packages stand on: the session, files, working space and size estimates."""
