SELECT log_file, line_no, line FROM error_log WHERE contains(line, 'File does not exist')
