"""Control data: each server's export settings and destinations, and requests to change them."""
