SELECT name, url, description, report_name, college, institution FROM departments
