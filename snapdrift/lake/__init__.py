"""Cataloguing and export of data lake tables with arbitrary schemas."""
