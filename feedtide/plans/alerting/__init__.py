"""Feed monitors and alert delivery to chat channels and the alert log."""
