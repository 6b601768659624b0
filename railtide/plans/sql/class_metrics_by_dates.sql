-- uses: class_figures
SELECT * FROM class_figures
