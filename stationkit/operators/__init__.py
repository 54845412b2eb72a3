"""DataFrame-to-DataFrame operators over typed reading tables and station tables."""
