"""DataFrame-to-DataFrame operators over cart events and warehouse rows."""
