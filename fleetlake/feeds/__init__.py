"""Parse JSON responses from the vehicle, route and weather APIs into typed rows."""
