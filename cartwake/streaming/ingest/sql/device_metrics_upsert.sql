SELECT * FROM current_devices
